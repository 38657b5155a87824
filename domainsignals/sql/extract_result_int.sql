SELECT response_id, TRY_CAST(trunc(TRY_CAST(CASE WHEN coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END) = 'OBJECT' THEN json_extract_string(body, '$.result') END AS DOUBLE)) AS INTEGER) AS result_int
FROM feature_responses
