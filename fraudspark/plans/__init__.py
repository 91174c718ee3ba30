"""End-to-end jobs that chain operators to turn an input table into published outputs."""
