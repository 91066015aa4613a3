SELECT DISTINCT message_id, publish_time,
       CASE WHEN item IS NULL THEN 'not_json'
            WHEN missing_key IS NOT NULL THEN 'missing_key'
            ELSE 'bad_value'
       END AS reason,
       if(item IS NULL, NULL, coalesce(missing_key, bad_value)) AS bad_field,
       octet_length(payload)::INT AS payload_bytes
FROM messages
WHERE NOT is_valid
