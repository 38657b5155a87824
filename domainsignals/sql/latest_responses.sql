SELECT domain, feature, response_id, body, fetched_at, n_fetches FROM (
  SELECT *, row_number() OVER (PARTITION BY domain, feature ORDER BY fetched_at DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY domain, feature) AS n_fetches
  FROM feature_responses) WHERE rn = 1
