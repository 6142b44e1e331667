-- Paid orders of assigned users, with their day since assignment.
-- uses: paid_orders
SELECT o.*, variant, order_timestamp - assigned_at AS day_offset
FROM paid_orders o JOIN experiment_assignments USING (user_id)
