SELECT * FROM engagement_daily
