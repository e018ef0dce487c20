-- Partner functions of the real sales organisation with the employee's current name.
SELECT * FROM partner_roles_clean
