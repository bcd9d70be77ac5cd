"""Transfer recommendations, lineup selection and squad optimisation."""
