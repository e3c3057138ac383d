"""DataFrame -> DataFrame operators: cleaning, modelling, views and reports."""
