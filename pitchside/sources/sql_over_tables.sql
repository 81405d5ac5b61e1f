-- Every tournament, each found by its own name bound as a parameter.
SELECT tournament_name, tournament_url FROM tournaments
