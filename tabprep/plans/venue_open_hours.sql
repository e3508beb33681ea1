-- needs: venues_clean
-- Venues open at each full hour of the week by district. Parts of the text become spans of minutes per day.
WITH days(name, day) AS (VALUES ('пн', 0), ('вт', 1), ('ср', 2), ('чт', 3), ('пт', 4), ('сб', 5), ('вс', 6)),
parts AS (SELECT id, trim(unnest(string_split(hours, ';'))) AS part FROM venues_clean),
fields AS (SELECT id, part, regexp_extract(part, '^(.*?),? ?(круглосуточно|\d\d:\d\d–\d\d:\d\d)(, ?перерыв (\d\d:\d\d–\d\d:\d\d))?$',
                                           ['days', 'span', 'pause', 'rest']) AS f FROM parts),
readable AS (SELECT id FROM fields GROUP BY id HAVING bool_and(f.span <> '')),
named AS (SELECT id, f, trim(unnest(string_split(replace(f.days, 'ежедневно', 'пн-вс'), ','))) AS token FROM fields),
daily AS (SELECT id, f, d.day FROM named JOIN days a ON a.name = left(token, 2) JOIN days b ON b.name = right(token, 2)
          JOIN days d ON (a.day <= b.day AND d.day BETWEEN a.day AND b.day) OR (a.day > b.day AND (d.day >= a.day OR d.day <= b.day))),
clock AS (SELECT id, day, CASE WHEN f.span = 'круглосуточно' THEN 0 ELSE left(f.span, 2)::INT * 60 + f.span[4:5]::INT END AS opens,
                 CASE WHEN f.span = 'круглосуточно' THEN 1440 ELSE f.span[7:8]::INT * 60 + right(f.span, 2)::INT END AS closes,
                 CASE WHEN f.rest <> '' THEN left(f.rest, 2)::INT * 60 + f.rest[4:5]::INT END AS pause,
                 CASE WHEN f.rest <> '' THEN f.rest[7:8]::INT * 60 + right(f.rest, 2)::INT END AS resumes FROM daily),
slots AS (SELECT DISTINCT id, (day * 24 + h) % 168 AS slot FROM clock, range(48) t(h)
          WHERE h * 60 >= opens AND h * 60 < closes + CASE WHEN closes <= opens THEN 1440 ELSE 0 END
            AND NOT coalesce(CASE WHEN resumes > pause THEN (h * 60) % 1440 >= pause AND (h * 60) % 1440 < resumes
                                  ELSE (h * 60) % 1440 >= pause OR (h * 60) % 1440 < resumes END, false)),
places AS (SELECT v.district, count(r.id) AS known FROM venues_clean v LEFT JOIN readable r USING (id) WHERE v.district IS NOT NULL GROUP BY 1),
counted AS (SELECT v.district, slot, count(*) AS n FROM venues_clean v JOIN readable USING (id) JOIN slots USING (id) GROUP BY 1, 2)
SELECT p.district, (s // 24 + 1)::INT AS weekday, (s % 24)::INT AS hour, coalesce(c.n, 0) AS open_venues, p.known AS known_venues
FROM places p CROSS JOIN range(168) w(s) LEFT JOIN counted c ON c.district = p.district AND c.slot = s
