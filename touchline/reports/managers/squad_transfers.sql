SELECT * FROM moves WHERE direction <> 'kept'
