SELECT *, 12::BIGINT AS month FROM daily_rides
