"""Job operations: restart and failure drills, user-defined jobs, and exports."""
