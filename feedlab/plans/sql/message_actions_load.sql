SELECT * FROM message_actions
WHERE user_id IS NOT NULL AND "time" IS NOT NULL AND receiver_id IS NOT NULL
