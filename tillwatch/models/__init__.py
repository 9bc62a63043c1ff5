"""ML jobs. Each trains a model, saves it to a new run folder, scores with the saved model and reports results."""
