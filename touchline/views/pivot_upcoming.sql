SELECT * FROM ticker
