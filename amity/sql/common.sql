-- Shared definitions for the DuckDB statements of the named queries.
-- Views friend_lines, profile_lines and pair_lookups hold the input tables.
WITH friend_fields AS (
  SELECT line_no, line,
         string_split(regexp_replace(regexp_replace(line, '\t+$', ''), '^[ \t\r]+|[ \t\r]+$', '', 'g'),
                      chr(9)) AS f
  FROM friend_lines
), friend_valid AS (
  SELECT line_no, line, f,
         coalesce(len(f) = 2 AND regexp_replace(f[2], ',+$', '') <> '', false) AS valid
  FROM friend_fields
), parsed_friends AS (
  SELECT line_no, CAST(f[1] AS BIGINT) AS user_id,
         list_transform(string_split(regexp_replace(f[2], ',+$', ''), ','), lambda x: CAST(x AS BIGINT)) AS friends
  FROM friend_valid WHERE valid
), edges AS (
  SELECT DISTINCT user_id, unnest(friends) AS friend_id FROM parsed_friends
), degrees AS (
  SELECT user_id, count(*) AS degree FROM edges GROUP BY user_id
), pairs AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         count(*) = 2 AND least(user_id, friend_id) <> greatest(user_id, friend_id) AS reciprocal,
         min(user_id) AS lister, count(*) AS n_edges
  FROM edges GROUP BY 1, 2
), shared AS (
  SELECT p.user_a, p.user_b, x.friend_id
  FROM pairs p JOIN edges x ON x.user_id = p.user_a
               JOIN edges y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
  WHERE p.reciprocal
), mutual AS (
  SELECT p.user_a, p.user_b, count(s.friend_id) AS mutual_count,
         coalesce(list(s.friend_id ORDER BY s.friend_id) FILTER (WHERE s.friend_id IS NOT NULL),
                  CAST([] AS BIGINT[])) AS mutual
  FROM pairs p LEFT JOIN shared s ON s.user_a = p.user_a AND s.user_b = p.user_b
  GROUP BY p.user_a, p.user_b
), profile_fields AS (
  SELECT line_no, line, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f
  FROM profile_lines
), profile_accepted AS (
  SELECT line_no, line, f,
         coalesce(len(f) >= 2 AND regexp_matches(f[1], '^[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false) AS accepted
  FROM profile_fields
), parsed_profiles AS (
  SELECT line_no, CAST(f[1] AS BIGINT) AS user_id, f[2] AS name, f[4] AS street, f[5] AS city,
         f[6] AS state,
         CASE WHEN regexp_matches(f[10], '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                   AND CAST(split_part(f[10], '/', 1) AS INT) >= 1
                   AND CAST(split_part(f[10], '/', 2) AS INT) >= 1
                   AND CAST(split_part(f[10], '/', 3) AS INT) >= 1
              THEN CAST(make_date(CAST(split_part(f[10], '/', 3) AS INT), 1, 1)
                        + to_months(CAST(split_part(f[10], '/', 1) AS INT) - 1)
                        + to_days(CAST(split_part(f[10], '/', 2) AS INT) - 1) AS DATE)
         END AS dob,
         f[10] AS raw_dob
  FROM profile_accepted WHERE accepted
), profiles AS (
  SELECT user_id, name, street, city, state, dob
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn
        FROM parsed_profiles) WHERE rn = 1
), name_city AS (
  SELECT user_id, name, city FROM profiles WHERE name IS NOT NULL AND city IS NOT NULL
), addresses AS (
  SELECT user_id, street, city, state FROM profiles
  WHERE street IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
), ages AS (
  SELECT user_id,
         CAST(year(current_date) - year(dob)
              - CAST(month(dob) * 100 + day(dob) > month(current_date) * 100 + day(current_date) AS INT)
              AS INT) AS age
  FROM profiles WHERE dob IS NOT NULL
), friend_ages AS (
  SELECT e.user_id, e.friend_id, a.age FROM edges e JOIN ages a ON a.user_id = e.friend_id
), averages AS (
  SELECT user_id, CAST(sum(age) AS DOUBLE) / count(*) AS avg_age FROM friend_ages GROUP BY user_id
), lowest AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_age, user_id) AS INT) AS position, user_id, avg_age
  FROM averages ORDER BY avg_age, user_id LIMIT 15
), requested AS (
  SELECT DISTINCT least(user_x, user_y) AS user_a, greatest(user_x, user_y) AS user_b
  FROM pair_lookups WHERE user_x IS NOT NULL AND user_y IS NOT NULL
), details AS (
  SELECT p.user_a, p.user_b,
         coalesce(list({'user_id': s.friend_id, 'name': n.name, 'city': n.city} ORDER BY s.friend_id)
                    FILTER (WHERE n.user_id IS NOT NULL),
                  CAST([] AS STRUCT(user_id BIGINT, name VARCHAR, city VARCHAR)[])) AS details
  FROM pairs p LEFT JOIN shared s ON s.user_a = p.user_a AND s.user_b = p.user_b
               LEFT JOIN name_city n ON n.user_id = s.friend_id
  GROUP BY p.user_a, p.user_b
), top_pairs AS (
  SELECT CAST(row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS INT) AS position, *
  FROM mutual ORDER BY mutual_count DESC, user_a, user_b LIMIT 10
)
