"""Generic DataFrame transformations, independent of the film rental domain."""
