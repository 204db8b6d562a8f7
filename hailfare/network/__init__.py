"""Graph analytics with zones as nodes and trips as edges."""
