"""Plans: end-to-end loads, the warehouse refresh, reports and analytics built on the operators."""
