SELECT uid, split, day_no, time_of_day,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM operation_log other
        WHERE other.split = event.split AND other.app_version = event.app_version
    ) AS app_version_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM operation_log other
        WHERE other.split = event.split AND other.device1 = event.device1
    ) AS device1_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM operation_log other
        WHERE other.split = event.split AND other.device2 = event.device2
    ) AS device2_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM operation_log other
        WHERE other.split = event.split AND other.device_code1 = event.device_code1
    ) AS device_code1_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM operation_log other
        WHERE other.split = event.split AND other.device_code2 = event.device_code2
    ) AS device_code2_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM operation_log other
        WHERE other.split = event.split AND other.device_code3 = event.device_code3
    ) AS device_code3_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM operation_log other
        WHERE other.split = event.split AND other.mac1 = event.mac1
    ) AS mac1_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM operation_log other
        WHERE other.split = event.split AND other.ip1 = event.ip1
    ) AS ip1_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM operation_log other
        WHERE other.split = event.split AND other.ip2 = event.ip2
    ) AS ip2_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM operation_log other
        WHERE other.split = event.split AND other.wifi = event.wifi
    ) AS wifi_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM operation_log other
        WHERE other.split = event.split AND other.ip1_sub = event.ip1_sub
    ) AS ip1_sub_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM operation_log other
        WHERE other.split = event.split AND other.ip2_sub = event.ip2_sub
    ) AS ip2_sub_users
FROM operation_log event
