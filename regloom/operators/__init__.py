"""DataFrame operators of the register-map engine."""
