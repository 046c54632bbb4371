SELECT lab_test_id, lab_name, unit_id FROM c_lab_tests
