"""Jobs that rank groups and posters and publish the results."""
