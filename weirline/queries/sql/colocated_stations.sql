-- uses: station_distances
WITH RECURSIVE reached(point_code, member) AS (
    SELECT point_code, point_code FROM station_register
    UNION
    SELECT r.point_code, other_point FROM reached r JOIN station_distances d ON d.point_code = member
    WHERE distance_m <= 100
), labelled AS (SELECT point_code, min(member) AS group_code FROM reached GROUP BY 1)
SELECT point_code, group_code, count(*) OVER (PARTITION BY group_code) AS group_size,
    sum(row_count) OVER (PARTITION BY group_code)::BIGINT AS group_rows
FROM labelled JOIN station_register USING (point_code)
