"""Per-user app usage duration, computed from numbered shards of usage reports."""
