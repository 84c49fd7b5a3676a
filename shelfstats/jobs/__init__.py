"""Jobs that apply the operators and write to stores and folders. They can be rerun after an interruption."""
