-- uses: changes, json_members
WITH quantities AS (
    SELECT part, id, try_cast(value AS INTEGER)::BIGINT AS amount FROM json_members
    WHERE field = 'quantity' AND json_kind = 'number' AND regexp_full_match(value, '-?[0-9]+')
), first_sends AS (
    SELECT * FROM changes WHERE data['id'] <> '' QUALIFY seq = min(seq) OVER (PARTITION BY value)
), owners AS (
    SELECT data['id'] AS order_key, first(data['user_id'] ORDER BY seq) AS owner
    FROM first_sends WHERE source_table = 'order' AND op = 'insert' GROUP BY ALL
), events AS (
    SELECT seq, data,
        CASE
            WHEN op = 'insert' THEN MAP {'user': 'user_register', 'cart': 'cart_add', 'order_line': 'order_detail',
                'payment': 'payment_success', 'refund': 'order_refund', 'comment': 'comment'}[source_table]
            WHEN op <> 'update' THEN NULL
            WHEN source_table = 'order' AND data['status'] = 'cancelled' AND old['status'] <> 'cancelled'
                THEN 'order_cancel'
            WHEN source_table = 'cart' AND n.amount > o.amount THEN 'cart_add'
        END AS event_type,
        if(source_table = 'user', data['id'], data['user_id']) AS own_user,
        if(source_table = 'order', data['id'], data['order_id']) AS order_key,
        if(source_table = 'cart' AND op = 'update', n.amount - o.amount, n.amount) AS quantity
    FROM first_sends
    LEFT JOIN quantities n ON n.part = 'data' AND n.id = seq
    LEFT JOIN quantities o ON o.part = 'old' AND o.id = seq
)
SELECT seq, event_type, data['id'] AS row_key, coalesce(own_user, owner) AS user_key, order_key,
    data['sku_id'] AS sku_key, quantity
FROM events LEFT JOIN owners USING (order_key) WHERE event_type IS NOT NULL
