-- The touches that can lie on a path.
-- uses: touches
SELECT * FROM touches WHERE touchpoint_status = 'delivered' AND touchpoint_time IS NOT NULL
