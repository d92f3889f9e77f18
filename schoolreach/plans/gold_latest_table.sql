-- Gold of each school code's current row by brute force: the row with the
-- greatest loaded_at, then the greatest source_file; rows still tied are
-- interchangeable, and the greatest by the remaining columns in table order
-- is taken. It runs through the same
-- cleaning, split and all-pairs distance search as the gold table.
-- Reads the view school_register; for checking results on small tables only.
WITH current_rows AS (
  SELECT * FROM school_register
  QUALIFY row_number() OVER (PARTITION BY udise_school_code ORDER BY loaded_at DESC, source_file DESC,
    school_name DESC NULLS LAST,
    state_name DESC NULLS LAST,
    district_name DESC NULLS LAST,
    block_name DESC NULLS LAST,
    latitude DESC NULLS LAST,
    longitude DESC NULLS LAST,
    class_from DESC NULLS LAST,
    class_to DESC NULLS LAST,
    school_category DESC NULLS LAST,
    school_management DESC NULLS LAST,
    rural_urban DESC NULLS LAST,
    total_teachers DESC NULLS LAST,
    class_students DESC NULLS LAST,
    pincode DESC NULLS LAST,
    academic_year DESC NULLS LAST) = 1
),
parsed AS (
  SELECT *,
    regexp_replace(CAST(total_teachers AS VARCHAR), '^\s+|\s+$', '', 'g') AS t_txt,
    regexp_replace(CAST(class_students AS VARCHAR), '^\s+|\s+$', '', 'g') AS s_txt,
    regexp_replace(CAST(latitude AS VARCHAR), '^\s+|\s+$', '', 'g') AS lat_txt,
    regexp_replace(CAST(longitude AS VARCHAR), '^\s+|\s+$', '', 'g') AS lon_txt,
    regexp_replace(CAST(class_to AS VARCHAR), '^\s+|\s+$', '', 'g') AS grade_txt
  FROM current_rows
),
numbers AS (
  SELECT *,
    COALESCE(CASE WHEN regexp_full_match(t_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(t_txt AS DOUBLE) END, 0.0) AS t,
    COALESCE(CASE WHEN regexp_full_match(s_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(s_txt AS DOUBLE) END, 0.0) AS s,
    CASE WHEN regexp_full_match(lat_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(lat_txt AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(lon_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(lon_txt AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(grade_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(grade_txt AS DOUBLE) END AS grade
  FROM parsed
),
clean AS (
  SELECT *,
    CASE WHEN COALESCE(grade >= 9, FALSE)
           OR COALESCE(contains(lower(school_category), 'secondary'), FALSE) THEN 1 ELSE 0 END AS level
  FROM numbers
  WHERE NOT COALESCE(regexp_full_match(district_name, '\p{Nd}+'), FALSE)
    AND NOT COALESCE(regexp_full_match(state_name, '\p{Nd}+'), FALSE)
    AND NOT COALESCE(state_name = district_name, FALSE)
    AND NOT (s / CASE WHEN t = 0 THEN 1.0 ELSE t END > 150)
    AND lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
),
prim AS (SELECT row_number() OVER () AS rid, * FROM clean WHERE level = 0),
sec AS (SELECT DISTINCT lat, lon FROM clean WHERE level = 1),
pairs AS (
  SELECT p.rid,
    sin((radians(s.lat) - radians(p.lat)) / 2) ^ 2
      + cos(radians(p.lat)) * cos(radians(s.lat)) * sin((radians(s.lon) - radians(p.lon)) / 2) ^ 2 AS h
  FROM prim p, sec s
),
best AS (
  SELECT rid, 2 * 6371.0 * asin(sqrt(least(min(h), 1.0))) AS distance_km FROM pairs GROUP BY rid
)
SELECT
  CAST(udise_school_code AS VARCHAR) AS school_id, school_name, state_name, district_name,
  s AS total_students, t AS total_teachers, lat AS latitude, lon AS longitude, b.distance_km,
  CASE WHEN t > 0 THEN round_even(s / t * 10, 0) / 10 ELSE 0.0 END AS PTR,
  b.distance_km > 5 AS is_desert,
  (CASE WHEN t > 0 THEN round_even(s / t * 10, 0) / 10 ELSE 0.0 END) < 10 AND t > 2 AS is_zombie,
  CAST((CASE WHEN b.distance_km > 5 THEN 50 ELSE 0 END) + (CASE WHEN t = 0 THEN 50 ELSE 0 END) AS INTEGER)
    AS fragility_score,
  school_category
FROM prim JOIN best b USING (rid)
