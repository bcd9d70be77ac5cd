SELECT * FROM played
