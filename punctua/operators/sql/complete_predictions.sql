SELECT * FROM (${usable_predictions}) WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
