-- uses: daily_highs
WITH RECURSIVE cells AS (
    SELECT date, round(cell_lat * 100)::BIGINT AS north, round(cell_lng * 100)::BIGINT AS east
    FROM daily_highs
    WHERE high > 25
), reached AS (
    SELECT date, north AS from_north, east AS from_east, north, east FROM cells
    UNION
    SELECT r.date, from_north, from_east, c.north, c.east
    FROM reached r
    JOIN cells c ON c.date = r.date AND abs(c.north - r.north) <= 1 AND abs(c.east - r.east) <= 1
)
SELECT date, from_north / 100 AS lat, from_east / 100 AS lng,
       min([north, east])[1] / 100 AS region_lat, min([north, east])[2] / 100 AS region_lng,
       count(*) AS region_cells
FROM reached
GROUP BY date, from_north, from_east
