SELECT * EXCLUDE (body, owner_user_id, view_count) FROM history
