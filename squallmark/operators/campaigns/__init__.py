"""Campaign performance analysis by weather, budget and traffic source."""
