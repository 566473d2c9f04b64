WITH {{current_segments}}
SELECT m.user_id, c.cluster_id FROM members m LEFT JOIN current_segments c USING (user_id)
