-- An expression that is 1 for the survivor among the copies of a prediction.
row_number() OVER (
    PARTITION BY service_date, trip_id, stop_id, feed_timestamp
    ORDER BY stop_sequence NULLS LAST, delay_sec, route_id,
        direction_id NULLS LAST, vehicle_id NULLS LAST)
