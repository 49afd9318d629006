SELECT uid, split, day_no, time_of_day, trans_amt,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM transaction_log other
        WHERE other.split = event.split AND other.acc_id1 = event.acc_id1
    ) AS acc_id1_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM transaction_log other
        WHERE other.split = event.split AND other.acc_id2 = event.acc_id2
    ) AS acc_id2_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM transaction_log other
        WHERE other.split = event.split AND other.acc_id3 = event.acc_id3
    ) AS acc_id3_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM transaction_log other
        WHERE other.split = event.split AND other.device1 = event.device1
    ) AS device1_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM transaction_log other
        WHERE other.split = event.split AND other.device2 = event.device2
    ) AS device2_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM transaction_log other
        WHERE other.split = event.split AND other.device_code1 = event.device_code1
    ) AS device_code1_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM transaction_log other
        WHERE other.split = event.split AND other.device_code2 = event.device_code2
    ) AS device_code2_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM transaction_log other
        WHERE other.split = event.split AND other.device_code3 = event.device_code3
    ) AS device_code3_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM transaction_log other
        WHERE other.split = event.split AND other.mac1 = event.mac1
    ) AS mac1_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM transaction_log other
        WHERE other.split = event.split AND other.ip1 = event.ip1
    ) AS ip1_users,
    (SELECT nullif(count(DISTINCT other.uid), 0) FROM transaction_log other
        WHERE other.split = event.split AND other.ip1_sub = event.ip1_sub
    ) AS ip1_sub_users
FROM transaction_log event
