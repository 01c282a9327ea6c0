"""Individual warehouse job steps that can be run on a dataset to inspect their output."""
