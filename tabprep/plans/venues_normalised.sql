-- Venues left-joined to prices, text normalised, types narrowed, with the category-plus-hours length.
SELECT v.id, lower(trim(regexp_replace(v.name, '[\s\pZ\x{0085}]+', ' ', 'g'))) AS name, lower(trim(regexp_replace(v.category, '[\s\pZ\x{0085}]+', ' ', 'g'))) AS category, lower(trim(regexp_replace(v.address, '[\s\pZ\x{0085}]+', ' ', 'g'))) AS address, lower(trim(regexp_replace(v.district, '[\s\pZ\x{0085}]+', ' ', 'g'))) AS district, lower(trim(regexp_replace(v.hours, '[\s\pZ\x{0085}]+', ' ', 'g'))) AS hours,
       v.rating::DOUBLE AS rating, v.chain::TINYINT AS chain, v.seats::SMALLINT AS seats,
       lower(trim(regexp_replace(p.price, '[\s\pZ\x{0085}]+', ' ', 'g'))) AS price, lower(trim(regexp_replace(p.avg_bill, '[\s\pZ\x{0085}]+', ' ', 'g'))) AS avg_bill,
       p.middle_avg_bill::INTEGER AS middle_avg_bill, p.middle_coffee_cup::INTEGER AS middle_coffee_cup,
       (COALESCE(length(lower(trim(regexp_replace(v.category, '[\s\pZ\x{0085}]+', ' ', 'g')))), 0) + COALESCE(length(lower(trim(regexp_replace(v.hours, '[\s\pZ\x{0085}]+', ' ', 'g')))), 0))::INTEGER AS total_len
FROM venues v LEFT JOIN venue_prices p ON p.id = v.id
