SELECT * FROM feed_actions
WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND "time" IS NOT NULL AND action IN ('view', 'like')
