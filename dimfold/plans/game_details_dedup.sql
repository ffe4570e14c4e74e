SELECT DISTINCT * FROM game_details
