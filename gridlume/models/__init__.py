"""Models trained on the readings: trends, clusters, forecasts and classifiers."""


class ConvergenceError(RuntimeError):
    """Raised when a model fails to converge within its iteration or restart limit."""
