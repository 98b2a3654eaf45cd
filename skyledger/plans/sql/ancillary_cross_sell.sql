WITH sold AS (SELECT booking_id FROM current_bookings WHERE booking_status IN ('Flown', 'Confirmed')),
held AS (SELECT DISTINCT booking_id, item_id FROM ancillary_purchases SEMI JOIN sold USING (booking_id)),
items AS (SELECT item_id, count(*) AS n FROM held GROUP BY item_id),
pairs AS (
    SELECT a.item_id, b.item_id AS with_item_id, count(*) AS both_bookings
    FROM held a JOIN held b ON a.booking_id = b.booking_id AND a.item_id <> b.item_id
    GROUP BY ALL
)
SELECT p.item_id, with_item_id, i.n AS item_bookings, w.n AS with_item_bookings, both_bookings,
       both_bookings / i.n AS confidence, (both_bookings / i.n) / (w.n / (SELECT count(*) FROM sold)) AS lift
FROM pairs p JOIN items i ON i.item_id = p.item_id JOIN items w ON w.item_id = with_item_id
