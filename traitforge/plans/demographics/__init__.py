"""Predict the age and sex of phone owners from their handsets and installed apps."""
