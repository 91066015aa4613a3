SELECT DISTINCT message_id, publish_time,
       octet_length(payload)::INT AS payload_bytes, md5(payload) AS payload_md5
FROM question_messages
