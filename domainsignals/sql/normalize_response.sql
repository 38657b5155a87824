SELECT response_id, CASE WHEN coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END) = 'OBJECT' THEN body ELSE '{}' END AS body, (coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '{}' END) = 'OBJECT') AS valid FROM feature_responses
