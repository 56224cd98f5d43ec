SELECT * FROM (${complete_predictions}) QUALIFY ${copy_number} = 1
