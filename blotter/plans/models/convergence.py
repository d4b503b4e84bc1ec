"""Convergence error for iterative fits, which raise rather than return an unconverged result."""


class NotConverged(ArithmeticError):
    """Raised when a fit does not converge within its iteration limit."""
