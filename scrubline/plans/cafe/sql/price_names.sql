-- The item that each price stands for.
SELECT *
FROM (VALUES ('1', 'Cookie'), ('1.5', 'Tea'), ('2', 'Coffee'), ('2.9', 'AVGpro'), ('3', 'JuORCa'), ('4', 'SmORSa'), ('5', 'Salad'))
    AS names(price_text, price_name)
