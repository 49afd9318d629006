SELECT uid, len(string_split(apps, '#'))::INTEGER AS app_number FROM user_apps
