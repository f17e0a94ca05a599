SELECT *, coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS pickup_month FROM trip_history
