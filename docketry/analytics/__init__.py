"""Reports, estimates and models over the case table and the action and party logs."""
