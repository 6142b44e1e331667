-- Each paid order once.
SELECT DISTINCT * FROM app_orders WHERE order_status = 'paid'
