"""DataFrame operators: silver cleaning, dimensions, facts and analytics."""
