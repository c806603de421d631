-- The fixed prices of the staple items.
SELECT staple, staple_price::DOUBLE AS staple_price
FROM (VALUES ('coffee', 2), ('cake', 3), ('cookie', 1), ('salad', 5), ('smoothie', 4), ('sandwich', 4), ('juice', 3), ('tea', 1.5))
    AS menu(staple, staple_price)
