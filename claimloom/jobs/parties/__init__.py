"""Jobs that resolve reported names to parties and maintain the party directory."""
