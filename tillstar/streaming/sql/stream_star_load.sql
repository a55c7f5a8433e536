SELECT * FROM {{star_incremental_load}}
