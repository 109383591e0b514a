-- uses: events
-- The standard feeds. In a list, which is what `key` is, null equals null.
mail AS (
    SELECT *, [sender_address, recipient_address] AS key
    FROM events WHERE source_table = 'mail_tracking' AND event_id IN ('RECEIVED', 'SEND')
),
addressed_mail AS (SELECT * FROM mail WHERE sender_address IS NOT NULL AND recipient_address IS NOT NULL),
desk_events AS (SELECT *, [target_user_name, device_host] AS key FROM events WHERE source_table = 'windows_logons'),
desk_logons AS (SELECT * FROM desk_events WHERE event_class_id = 'LOGON'),
shell_attempts AS (
    SELECT *, [target_user_name, device_host] AS key
    FROM events WHERE source_table = 'unix_logons' AND event_class_id = 'USER_AUTH'
),
vpn_attempts AS (
    SELECT *, [target_user_name, attacker_address] AS key
    FROM events WHERE source_table = 'vpn_access' AND operation IN ('Access granted', 'Access denied')
)
