SELECT order_id, created_at, loaded_at FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-03-02 00:00:00+00'
