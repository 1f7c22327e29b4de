-- The dictionary read back after saving.
SELECT neigh_key, code FROM neighbourhoods
