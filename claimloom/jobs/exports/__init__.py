"""Jobs that build, deliver and preview exports."""
