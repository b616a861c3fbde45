"""Price dashboard reports computed from the marts."""
