WITH RECURSIVE downward (employee_num, outcome, chain) AS (
    SELECT employee_num, if(supervisor_num IS NULL, 'top', 'broken'), [employee_num]
    FROM employees
    WHERE supervisor_num IS NULL OR supervisor_num NOT IN (SELECT employee_num FROM employees)
    UNION ALL
    SELECT employees.employee_num, outcome, list_append(chain, employees.employee_num)
    FROM downward JOIN employees ON supervisor_num = downward.employee_num
)
SELECT employee_num, coalesce(outcome, 'loop') AS outcome, chain[1] AS root_num, len(chain)::INT - 1 AS chain_depth,
    chain[2] AS leader_l1_num, chain[3] AS leader_l2_num, chain[4] AS leader_l3_num
FROM employees
LEFT JOIN downward USING (employee_num)
