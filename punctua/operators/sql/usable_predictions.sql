SELECT * FROM (${dated_predictions}) WHERE route_id IS NOT NULL AND delay_sec IS NOT NULL
