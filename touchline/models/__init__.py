"""Models trained across all seasons. Predictive models train only on the early gameweeks."""

# The last gameweek in the training set; later gameweeks are held out for evaluation.
LAST_TRAINING_GAMEWEEK = 25
