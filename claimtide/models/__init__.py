"""Training, scoring, saving and loading of the predictive models."""
