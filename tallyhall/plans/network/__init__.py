"""Graph analytics jobs over the groups connected by shared posters and voters."""
