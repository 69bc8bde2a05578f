"""Pipeline jobs that read and write tables under a caller-supplied root directory."""
