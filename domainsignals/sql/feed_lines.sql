SELECT line_id, received_at, feed, line AS domain, MAP()::MAP(VARCHAR, VARCHAR) AS features FROM domain_feed
